SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, l_ingest_ts, outcome AS reason
FROM line_outcomes WHERE outcome <> 'loaded'
