WITH RECURSIVE {{dating_base}},
cand AS ({{rung_candidates}}),
{{snap_walk}}
SELECT o.ref_nbr, o.company, o.cust_id, o.doc_date, CAST(c.rung AS INTEGER) AS rung, c.lag,
  CAST(round_even(c.lag - 4, 0) AS INTEGER) AS "offset", c.d0 AS candidate_date, s.d AS snapped_date,
  s.d > DATE '2024-07-28' AS after_cutoff
FROM cand c JOIN open_rows o ON o.rid = c.rid JOIN snapped s ON s.rid = c.rid AND s.rung = c.rung
