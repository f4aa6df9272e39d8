-- The four lookups as keyed JSON records (nulls written out); a lookup of 100 characters or fewer is skipped.
WITH recs AS (
    SELECT 'cities' AS "table", coalesce(county_id_sos, '') || coalesce(fips_code, '') AS lookup,
           to_json({'county_id_sos': county_id_sos, 'county_name': county_name, 'fips_code': fips_code,
                    'location_name': location_name}) AS record,
           length(concat_ws(';', coalesce(county_id_sos, ''), coalesce(county_name, ''), coalesce(fips_code, ''),
                            coalesce(location_name, ''))) + 1 AS chars
    FROM (SELECT DISTINCT * FROM cities)
    UNION ALL
    SELECT 'schools', coalesce(school_dist_num, ''),
           to_json({'school_dist_num': school_dist_num, 'location_name': location_name,
                    'county_id_sos': county_id_sos, 'county_name': county_name}),
           length(concat_ws(';', coalesce(school_dist_num, ''), coalesce(location_name, ''),
                            coalesce(county_id_sos, ''), coalesce(county_name, ''))) + 1
    FROM (SELECT DISTINCT * FROM schools)
    UNION ALL
    SELECT 'questions', coalesce(county_id_sos, '') || coalesce(office_id, '') || coalesce(school_dist_num, ''),
           to_json({'county_id_sos': county_id_sos, 'office_id': office_id, 'mcd_fips': mcd_fips,
                    'school_dist_num': school_dist_num, 'question_num': question_num,
                    'question_title': question_title, 'question_body': question_body}),
           length(concat_ws(';', coalesce(county_id_sos, ''), coalesce(office_id, ''), coalesce(mcd_fips, ''),
                            coalesce(school_dist_num, ''), coalesce(question_num, ''), coalesce(question_title, ''),
                            coalesce(question_body, ''))) + 1
    FROM (SELECT DISTINCT * FROM questions)
    UNION ALL
    SELECT 'precincts', coalesce(county_id_sos, '') || coalesce(precinct_id, ''),
           to_json({'county_id_sos': county_id_sos, 'precinct_id': precinct_id, 'precinct_name': precinct_name,
                    'cong_dist': cong_dist, 'leg_dist': leg_dist, 'cty_com_dist': cty_com_dist,
                    'jud_dist': jud_dist, 'soil_dist': soil_dist, 'mcd_fips': mcd_fips,
                    'school_dist_num': school_dist_num}),
           length(concat_ws(';', coalesce(county_id_sos, ''), coalesce(precinct_id, ''), coalesce(precinct_name, ''),
                            coalesce(cong_dist, ''), coalesce(leg_dist, ''), coalesce(cty_com_dist, ''),
                            coalesce(jud_dist, ''), coalesce(soil_dist, ''), coalesce(mcd_fips, ''),
                            coalesce(school_dist_num, ''))) + 1
    FROM (SELECT DISTINCT * FROM precincts)
)
SELECT "table", lookup, CAST(record AS VARCHAR) AS record
FROM recs WHERE "table" IN (SELECT "table" FROM recs GROUP BY "table" HAVING sum(chars) > 100)
