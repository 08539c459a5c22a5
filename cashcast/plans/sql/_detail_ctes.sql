{{dating_base}},
cand AS ({{rung_candidates}}),
{{snap_walk}},
dated AS ({{dated_open}}),
detail AS ({{detail}})
