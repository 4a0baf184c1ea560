SELECT season, week, team, w_l,
  CASE WHEN regexp_full_match(trim(split_part(w_l, '-', 1)), '[0-9]+')
       THEN TRY_CAST(trim(split_part(w_l, '-', 1)) AS INTEGER) END AS wins,
  CASE WHEN regexp_full_match(trim(split_part(w_l, '-', 2)), '[0-9]+')
       THEN TRY_CAST(trim(split_part(w_l, '-', 2)) AS INTEGER) END AS losses,
  CASE WHEN regexp_full_match(trim(split_part(w_l, '-', 3)), '[0-9]+')
       THEN TRY_CAST(trim(split_part(w_l, '-', 3)) AS INTEGER) END AS ties
FROM (SELECT DISTINCT season, week, team, w_l FROM efficiency)
