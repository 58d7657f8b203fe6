SELECT * FROM {{wide_olap_backfill}} ANTI JOIN {{wide_olap_rejects}} USING (msg_id)
