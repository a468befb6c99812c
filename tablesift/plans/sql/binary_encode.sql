WITH s AS (SELECT min(l_linestatus) lo FROM lineitem)
SELECT l_orderkey, l_linenumber, (l_linestatus IS NOT DISTINCT FROM s.lo)::INTEGER AS binl_linestatus FROM lineitem, s
