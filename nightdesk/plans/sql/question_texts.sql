-- Printed text of every ballot question.
SELECT DISTINCT ON (county_id_sos, office_id, mcd_fips, school_dist_num)
       county_id_sos, office_id, mcd_fips, school_dist_num,
       CASE WHEN regexp_extract(question_num, 'QUESTION (\d+)', 1) <> ''
            THEN 'Question ' || regexp_extract(question_num, 'QUESTION (\d+)', 1) || ': '
                 || replace(replace(question_body, '^', ';'), '&bull;', '•') END AS question_text
FROM questions
