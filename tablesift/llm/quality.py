"""Line-first cleaning of documents.

Every line is judged on its own: navigation and legal boilerplate, lines made
mostly of symbols, short lines without closing punctuation, and lines repeated
from above are removed; all others, empty ones too, stay as they are. A document
is then rejected if the lines that stay hold too small a share of its words.
Documents that are too short, or that mostly repeat themselves, fail before that.

A NULL text has no words, and its cleaned text is empty. Ids and repeated rows do not matter: each row is
judged alone. Texts are read whole, whatever their length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesift.llm.text import WordBatch, column, mix64, word_batches

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, n_kept_words long, base_failed boolean, kept boolean, clean_text string")

SYMBOLS = b"#*$%&|<>"

#: Phrases of page navigation and legal notices in English, German, French and Spanish, in lower case.
BOILERPLATE = re.compile(
    "all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|"
    "we use cookies|accept cookies|click here|read more|sign in|log in|subscribe|"
    "skip to content|back to top|share this|enable javascript|lorem ipsum|"
    "alle rechte vorbehalten|nutzungsbedingungen|datenschutzerklärung|hier klicken|mehr lesen|anmelden|nach oben|"
    "tous droits réservés|conditions d.utilisation|politique de confidentialité|cliquez ici|lire la suite|se connecter|"
    "todos los derechos reservados|términos de uso|política de privacidad|haga clic aquí|leer más|iniciar sesión".encode())
#: Share of a line's words from which such phrases make it boilerplate.
BOILERPLATE_SHARE = 1 / 3

_CLOSING = tuple(c.encode() for c in ".!?:;\"')]}…»”’。！？")


def repeated_words(words: WordBatch, width: int = 3) -> np.ndarray:
    """Per document, the words inside windows of ``width`` words that occur
    more than once in that document."""
    out = np.zeros(len(words.counts), np.int64)
    n = len(words.start)
    if n < width:
        return out
    h, doc = words.hashes(), words.documents()
    size = n - width + 1
    key = mix64(doc[:size].astype(np.uint64))
    for k in range(width):
        key = mix64(key * np.uint64(0x9E3779B97F4A7C15) + h[k:k + size])
    inside = np.flatnonzero(doc[:size] == doc[width - 1:])
    order = inside[np.argsort(key[inside], kind="stable")]
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    covered = np.zeros(n, bool)
    for k in range(width):
        covered[order[twice] + k] = True
    return np.bincount(doc[covered], minlength=len(out)).astype(np.int64)


def line_report(text: bytes, max_symbol_share: float, short_words: int) -> tuple[int, list[bytes]]:
    """``(number of repeated lines, lines that stay)`` of one document."""
    seen: set[bytes] = set()
    repeats, stay = 0, []
    for line in text.split(b"\n"):
        n = len(line.split())
        if not n:
            stay.append(line)
            continue
        if line in seen:
            repeats += 1
            continue
        seen.add(line)
        symbols = len(line) - len(line.translate(None, SYMBOLS))
        if symbols > max_symbol_share * n:
            continue
        if n < short_words and not line.rstrip().endswith(_CLOSING):
            continue
        if sum(len(phrase.split()) for phrase in BOILERPLATE.findall(line.lower())) > BOILERPLATE_SHARE * n:
            continue
        stay.append(line)
    return repeats, stay


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_words: int = 50, max_repeat_share: float = 0.5,
                min_kept_share: float = 0.5, max_symbol_share: float = 0.3,
                short_words: int = 4) -> DataFrame:
    """Counts, the verdict ``kept`` and the text without its failing lines,
    ``clean_text``, for every document.

    ``max_symbol_share`` is symbols per word of a line; ``short_words`` is the
    length from which a line may lack closing punctuation.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_symbol = np.zeros(256, np.int64)
        is_symbol[list(SYMBOLS)] = 1
        starts_char = (np.arange(256) & 0xC0) != 0x80
        starts_char[[32, 9, 10, 11, 12, 13]] = False
        for batch in batches:
            ids = column(batch, "doc_id")
            for at, upto, words in word_batches(column(batch, "text")):
                sums = np.zeros((2, len(words.data) + 1), np.int64)
                np.cumsum(starts_char[words.data], out=sums[0, 1:])
                np.cumsum(is_symbol[words.data], out=sums[1, 1:])
                chars, symbols = np.diff(sums[:, words.edges], axis=1)
                n, repeated = words.counts, repeated_words(words)
                raw, edges = words.data.tobytes(), words.edges.tolist()
                repeats, lines = zip(*[line_report(raw[a:b], max_symbol_share, short_words)
                                       for a, b in zip(edges, edges[1:])])
                clean = [b"\n".join(stay) for stay in lines]
                n_clean = np.array([len(text.split()) for text in clean], np.int64)
                failed = (n < min_words) | (repeated > max_repeat_share * n)
                kept = ~failed & (n_clean >= min_kept_share * n)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, upto - at)] + [pa.array(x) for x in (
                        n.astype(np.int64), chars, symbols, np.array(repeats, np.int64), repeated, n_clean,
                        failed, kept)] + [pa.array(clean, pa.binary()).view(pa.string())],
                    names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                           "n_repeat_words", "n_kept_words", "base_failed", "kept", "clean_text"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(judge, SCHEMA))
