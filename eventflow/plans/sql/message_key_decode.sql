SELECT topic, "partition", "offset",
       CASE WHEN octet_length("key") = 4 THEN CAST(('0x' || hex("key")) AS UBIGINT)::BIGINT END AS key_user,
       CASE WHEN octet_length("key") <> 4 THEN decode("key") END AS key_text
FROM topic_records
WHERE "key" IS NOT NULL
