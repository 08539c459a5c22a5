WITH RECURSIVE {{detail_ctes}}
SELECT * FROM detail
