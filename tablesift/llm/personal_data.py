"""Personal data found by patterns and, from there, by context.

Four kinds of identifiers have a fixed form: e-mail addresses, IP addresses,
payment cards and phone numbers. Credentials are known by their looks: a long random
value that a label assigns. All are the seeds of a bootstrapped search for identifiers of unknown form: the word before an entity is a lexical pattern
("passport", "id:"), and patterns and the values after them form a graph. In turn,
a pattern is scored by the share of all its occurrences in the corpus that known
values follow, and a value by the patterns it follows. Values after patterns that
end up with a high score are personal data too, of the kind ``id``, as credentials are. They hold at least one digit.

Everything runs as DataFrame expressions in the JVM. NULL texts are empty. Rows
are told apart by a key of their own, so ids may be NULL or repeated.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesift.llm.text import small, stored

#: In the order in which spans that start at the same character are listed.
KINDS = ("email", "ip", "card", "phone", "id")

_LOCAL, _HOST = r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]"
_EMAIL = rf"@{_HOST}++(?:\.{_HOST}++)++"
_IP = r"\.[0-9]++\.[0-9]++\.[0-9]++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_TOKEN = r"[A-Za-z0-9_-]"
_WITH_DIGIT = r"[A-Za-z_-]*+[0-9]"

#: Per kind: a cheap test that a text may have a match, what can lie between two
#: matches, and the match. What lies between is consumed whole runs at a time, so
#: that the search stays linear on any text.
PATTERNS = {
    "email": ("@", rf"(?:[^A-Za-z0-9._%+-]++|{_LOCAL}++(?!{_EMAIL}))*+", rf"{_LOCAL}++{_EMAIL}"),
    "ip": (r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", rf"(?:[^0-9]++|[0-9]++(?!{_IP}))*+", rf"[0-9]++{_IP}"),
    "card": (r"[0-9](?:[\x20-]?[0-9]){11}", r"(?:[^0-9]++|[0-9](?![\x20-]?[0-9]))*+", r"[0-9](?:[\x20-]?+[0-9])++"),
    "phone": (r"\+[0-9]", rf"(?:[^+]++|\+(?!{_PHONE[2:]}))*+", _PHONE),
    "id": (r"[0-9]", rf"(?:[^A-Za-z0-9_-]++|(?!{_WITH_DIGIT}){_TOKEN}++)*+", rf"{_TOKEN}++"),
}

#: A context: a word with the punctuation right after it, or punctuation alone. A value may
#: follow directly, as in "id:7"; opening brackets and quotes before it are skipped. A dot,
#: slash or apostrophe joins a word only to a letter.
_IN_WORD = r"[-_@&+%[^\x20\x09-\x0D\p{P}\p{S}]]"
_OPENING = r"""\p{Ps}\p{Pi}"'`"""
_AFTER_WORD = rf"[\p{{P}}\p{{S}}&&[^-_@&+%{_OPENING}]]"
_WORD = rf"{_IN_WORD}(?:{_IN_WORD}|[./'’](?=\p{{L}}))*+{_AFTER_WORD}*+"
CONTEXT = rf"(?:{_WORD}|{_AFTER_WORD}++)"
#: What may stand between a context and its value, the last word before that, and the context at its end.
#: Each is tried at few positions, so a gap of any length is searched whole.
_SPACE = r"\x20\x09-\x0D"
_SKIPPED = rf"(?<![{_SPACE}{_OPENING}])[{_SPACE}{_OPENING}]++$"
_LAST_WORD = rf"(?<![^{_SPACE}])[^{_SPACE}]++$"
_LAST_CONTEXT = rf"((?<!{_IN_WORD}){_WORD}|{_AFTER_WORD}++)$"
#: A credential: 20 characters or more with digits between letters, after ``=`` or ``:``.
_RANDOM = r"^(?=.*[0-9][A-Za-z]+[0-9])[A-Za-z0-9_-]*[A-Za-z0-9]{20}"

_SPAN = "struct<start:int,end:int,value:string,before:string>"


def matches(text: Column, kind: str) -> Column:
    """All matches from left to right, none overlapping: start and end in
    characters, the matched text, and the context before it in lower case."""
    may, between, match = PATTERNS[kind]
    pattern = F.lit(rf"\G({between})({match})")
    pairs = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(1)).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(2)).alias("value"))
    none = F.array().cast(f"array<{_SPAN}>")

    def step(found: Column, pair: Column) -> Column:
        gap, value = pair["gap"], pair["value"]
        start = found["at"] + F.length(gap)
        end = start + F.length(value)
        word = F.regexp_extract(F.regexp_replace(gap, _SKIPPED, ""), _LAST_WORD, 0)
        before = F.lower(F.regexp_extract(word, _LAST_CONTEXT, 1))
        span = F.struct(start.alias("start"), end.alias("end"), value.alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), F.concat(found["spans"], F.array(span)).alias("spans"))

    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda x: x["spans"])
    return F.when(text.rlike(may), found).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def valid(kind: str, span: Column) -> Column:
    """The test that a match must pass to count."""
    value = span["value"]
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.coalesce(
            F.regexp_extract(p, "^0*([0-9]{1,3})$", 1).try_cast("int") <= 255, F.lit(False)))
    digits = _digits(value)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "card":
        def luhn(total: Column, i: Column) -> Column:
            d = F.substring(digits, -i, F.lit(1)).try_cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
            return total + F.when(d > 9, d - 9).otherwise(d)
        checked = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), luhn)
        return F.when(F.length(digits).between(12, 19), checked % 10 == 0).otherwise(False)
    return F.lit(True)


def credential(span: Column) -> Column:
    """Whether a value looks random and a label assigns it, as in ``token = "4f0c.."``."""
    return span["value"].rlike(_RANDOM) & span["before"].rlike("[=:]$")


def entities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(row, doc_id, email, ip, card, phone, id)``: arrays of valid matches. ``id``
    holds candidates, tokens with a digit that no entity overlaps."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    raw = docs.select(F.col(id_col).alias("doc_id"), *[matches(text, k).alias(k) for k in KINDS])
    found = raw.select("doc_id", "id", *[F.filter(k, partial(valid, k)).alias(k) for k in KINDS[:-1]])
    free = F.filter("id", lambda s: ~F.exists(F.concat(*KINDS[:-1]), lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"])))
    return found.select(F.monotonically_increasing_id().alias("row"), "doc_id", *KINDS[:-1], free.alias("id"))


def telling_patterns(found: DataFrame, docs: DataFrame, text_col: str = "text", least_values: int = 3,
                     least_score: float = 0.5, rounds: int = 4) -> DataFrame:
    """``(before, score)``: the words after which personal data stands at least
    ``least_score`` of the time, seen before ``least_values`` different values or more."""
    spans = found.select(F.explode(F.concat(
        F.transform(F.concat(*KINDS[:-1]), lambda s: F.struct(s["before"].alias("before"), s["value"].alias("value"), F.lit(1.0).alias("seed"))),
        F.transform("id", lambda s: F.struct(s["before"].alias("before"), s["value"].alias("value"), credential(s).cast("double").alias("seed"))))).alias("s"))
    edges = (spans.select("s.*").filter("before <> ''").groupBy("before", "value")
             .agg(F.count("*").alias("n"), F.max("seed").alias("seed")))
    patterns = edges.groupBy("before").agg(F.count("*").alias("values")).filter(F.col("values") >= least_values)
    patterns = stored(patterns.select("before"), "patterns")
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(text_col), F.lit(CONTEXT), F.lit(0))).alias("before"))
    total = words.join(small(patterns, 1_000_000), "before").groupBy("before").agg(F.count("*").alias("total"))
    edges = stored(edges.join(total, "before"), "pattern-values")
    values = edges.groupBy("value").agg(F.max("seed").alias("score"))
    for step in range(rounds):
        scores = (edges.join(values, "value").groupBy("before")
                  .agg((F.sum(F.col("n") * F.col("score")) / F.first("total")).alias("score")))
        scores = stored(scores, "pattern-scores")
        by_value = F.greatest(F.max("seed"), 1 - F.exp(F.sum(F.log(F.greatest(1 - F.col("score"), F.lit(1e-9))))))
        values = edges.join(scores, "before").groupBy("value").agg(by_value.alias("score"))
    return scores.filter(F.col("score") >= least_score)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, email, ip, card, phone, id)`` for every row of ``docs``: arrays of
    ``(start, end, value, before)``, positions counted in characters."""
    found = stored(entities(docs, id_col, text_col), "entities")
    good = telling_patterns(found, docs, text_col)
    new = (found.select("row", F.explode("id").alias("s")).join(good, F.col("s.before") == good["before"], "left")
           .filter(good["before"].isNotNull() | credential(F.col("s")))
           .groupBy("row").agg(F.array_sort(F.collect_list("s")).alias("new")))
    return (found.join(new, "row", "left").select(
        "doc_id", *KINDS[:-1], F.coalesce("new", F.array().cast(f"array<{_SPAN}>")).alias("id")))


def listing(*kinds: str) -> Column:
    """``kind:start:end`` of all spans of the given columns by start, then kind."""
    def placed(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))

    spans = F.concat(*map(placed, kinds))
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
