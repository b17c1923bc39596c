-- Lounge booking requests decided in arrival order: rejected when starting inside an accepted booking.
WITH RECURSIVE
m AS (SELECT DISTINCT ON (seq) * FROM reservation WHERE lounge_id IS NOT NULL AND table_id IS NULL),
c AS (SELECT seq, lounge_id AS vid, date_time AS s,
             CASE WHEN duration >= 0 THEN date_time + duration * INTERVAL 1 MINUTE END AS e,
             row_number() OVER (PARTITION BY lounge_id ORDER BY seq) AS n
      FROM m),
f(vid, n, seq, ok, acc) AS (
  SELECT vid, n, seq, true,
         CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN [struct_pack(s := s, e := e)]
              ELSE CAST([] AS STRUCT(s TIMESTAMP, e TIMESTAMP)[]) END
  FROM c WHERE n = 1
  UNION ALL
  SELECT vid, n, seq, ok2,
         CASE WHEN ok2 AND s IS NOT NULL AND e IS NOT NULL THEN list_append(acc, struct_pack(s := s, e := e)) ELSE acc END
  FROM (SELECT c.vid, c.n, c.seq, c.s, c.e, f.acc,
               (c.s IS NULL OR NOT coalesce(list_bool_or(list_transform(f.acc, lambda x: x.s <= c.s AND c.s <= x.e)), false)) AS ok2
        FROM f JOIN c ON c.vid = f.vid AND c.n = f.n + 1)
)
SELECT m.seq, m.reservation_id, m.lounge_id, CASE WHEN f.ok THEN 'accepted' ELSE 'rejected' END AS status,
       CAST(CASE WHEN NOT f.ok THEN -20021 END AS INTEGER) AS error_code
FROM m JOIN f ON m.seq = f.seq
