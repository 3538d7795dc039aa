WITH flights AS MATERIALIZED {{position_ingest_stream}}
FROM {{snapshot_rebuild}}
