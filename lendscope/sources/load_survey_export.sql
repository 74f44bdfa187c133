-- uses: 
SELECT file_name, line_no, CASE WHEN (t[1]) IS NULL OR (t[1]) = '' OR (t[1]) = '""' THEN NULL WHEN starts_with(t[1], '"') THEN replace(substr(t[1], 2, length(t[1]) - 2), '""', '"') ELSE t[1] END AS submission_id, CASE WHEN (t[2]) IS NULL OR (t[2]) = '' OR (t[2]) = '""' THEN NULL WHEN starts_with(t[2], '"') THEN replace(substr(t[2], 2, length(t[2]) - 2), '""', '"') ELSE t[2] END AS respondent_id, CASE WHEN (t[4]) IS NULL OR (t[4]) = '' OR (t[4]) = '""' THEN NULL WHEN starts_with(t[4], '"') THEN replace(substr(t[4], 2, length(t[4]) - 2), '""', '"') ELSE t[4] END AS loan_id, CASE WHEN (t[3]) IS NULL OR (t[3]) = '' OR (t[3]) = '""' THEN NULL WHEN starts_with(t[3], '"') THEN replace(substr(t[3], 2, length(t[3]) - 2), '""', '"') ELSE t[3] END AS submitted_at, CAST(CASE WHEN (t[5]) IS NULL OR (t[5]) = '' OR (t[5]) = '""' THEN NULL WHEN starts_with(t[5], '"') THEN replace(substr(t[5], 2, length(t[5]) - 2), '""', '"') ELSE t[5] END AS INTEGER) AS nps_score, CASE WHEN (t[6]) IS NULL OR (t[6]) = '' OR (t[6]) = '""' THEN NULL WHEN starts_with(t[6], '"') THEN replace(substr(t[6], 2, length(t[6]) - 2), '""', '"') ELSE t[6] END AS main_reason, CASE WHEN (t[7]) IS NULL OR (t[7]) = '' OR (t[7]) = '""' THEN NULL WHEN starts_with(t[7], '"') THEN replace(substr(t[7], 2, length(t[7]) - 2), '""', '"') ELSE t[7] END AS improvement_suggestion, CASE WHEN (t[8]) IS NULL OR (t[8]) = '' OR (t[8]) = '""' THEN NULL WHEN starts_with(t[8], '"') THEN replace(substr(t[8], 2, length(t[8]) - 2), '""', '"') ELSE t[8] END AS happy_with_device, CASE WHEN (t[9]) IS NULL OR (t[9]) = '' OR (t[9]) = '""' THEN NULL WHEN starts_with(t[9], '"') THEN replace(substr(t[9], 2, length(t[9]) - 2), '""', '"') ELSE t[9] END AS happy_with_service, CASE WHEN (t[10]) IS NULL OR (t[10]) = '' OR (t[10]) = '""' THEN NULL WHEN starts_with(t[10], '"') THEN replace(substr(t[10], 2, length(t[10]) - 2), '""', '"') ELSE t[10] END AS payment_delay, CASE WHEN (t[11]) IS NULL OR (t[11]) = '' OR (t[11]) = '""' THEN NULL WHEN starts_with(t[11], '"') THEN replace(substr(t[11], 2, length(t[11]) - 2), '""', '"') ELSE t[11] END AS support_difficulty, CASE WHEN (t[12]) IS NULL OR (t[12]) = '' OR (t[12]) = '""' THEN NULL WHEN starts_with(t[12], '"') THEN replace(substr(t[12], 2, length(t[12]) - 2), '""', '"') ELSE t[12] END AS battery_issue, CASE WHEN (t[13]) IS NULL OR (t[13]) = '' OR (t[13]) = '""' THEN NULL WHEN starts_with(t[13], '"') THEN replace(substr(t[13], 2, length(t[13]) - 2), '""', '"') ELSE t[13] END AS uses_moapp, CASE WHEN len(t) = 14 THEN CASE WHEN (t[14]) IS NULL OR (t[14]) = '' OR (t[14]) = '""' THEN NULL WHEN starts_with(t[14], '"') THEN replace(substr(t[14], 2, length(t[14]) - 2), '""', '"') ELSE t[14] END END AS preferred_channel
FROM (SELECT file_name, line_no, regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^",]*)', 1) AS t
      FROM survey_export_lines
      WHERE line_no <> 1 AND regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*')) p
WHERE len(t) IN (13, 14) AND (t[5] = '' OR regexp_full_match(t[5], '-?[0-9]{1,9}'))
