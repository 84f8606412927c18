-- First ceil(0.8 n) rows by md5('42:' || row_id), then row_id, are train.
WITH r AS (SELECT row_id, ROW_NUMBER() OVER (ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) AS rk,
                  COUNT(*) OVER () AS n FROM labelled_corpus)
SELECT row_id, CASE WHEN rk <= n - CAST(ceil(n / 5.0) AS BIGINT) THEN 'train' ELSE 'test' END AS split FROM r
