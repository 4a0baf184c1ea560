-- uses: week_label_map
SELECT DISTINCT s.*, 'unreadable week label' AS reason
FROM schedule s
JOIN week_label_map m
  ON s.schedule_week IS NOT DISTINCT FROM m.schedule_week AND s.schedule_season = m.schedule_season
WHERE s.schedule_season >= 2000 AND NOT m.readable
