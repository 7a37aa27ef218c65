-- Cases each ordered rule decides (reached) or loses to an earlier one (lost), in three rule chains.
WITH g AS (SELECT s.pidm, s.partnership,
                  [s.pidm IN (SELECT pidm FROM ({graduates}) a), s.pidm IN (SELECT pidm FROM ({degree_applicants}) b),
                   s.pidm IN (SELECT pidm FROM ({near_completion}) c), p.term_no_summer IS NULL OR p.term_all IS NULL,
                   s.partnership = 'Pathways',
                   s.partnership IN ('Non-Partnership', 'College Partnerships', 'Day Time', 'Partner Online', 'Univ Online'), true] AS holds
           FROM (SELECT DISTINCT pidm, partnership FROM ({graduation_status MARKED}) x) s JOIN ({projected_term}) p USING (pidm)),
y AS (SELECT [s.deg_level = 'GE', partnership = 'Pathways' AND year_code IN ('Y1', 'Y2', 'Y3', 'Y4'),
              partnership = 'Pathways' AND year_code IN ('Y5', 'Y6', 'Y7+'), partnership <> 'Pathways' AND (credits IS NULL OR credits < 45),
              partnership <> 'Pathways' AND credits BETWEEN 45 AND 89.9, partnership <> 'Pathways' AND credits BETWEEN 90 AND 134.9,
              credits >= 135, true] AS holds
      FROM ({school_year}) s LEFT JOIN (SELECT DISTINCT pidm, credits FROM ({undergrad_gpa}) u) u USING (pidm)
      LEFT JOIN ({cohort_year_lookup}) c ON c.pidm = s.pidm AND c.term_code = s.termcode),
edu AS (SELECT ['BA ECP', 'BA ECE', 'BA SS/ECE', 'BA LAS/ECE', 'BA ELED', 'BA SS/ELED', 'BA LAS/ELED', 'BA SPE', 'BA SS/SPE',
                'BA LAS/SPE', 'BA_ECED', '00 PBECE', 'ND_ECED_CERT'] AS codes),
a AS (SELECT [deg_level = 'GR' AND partnership NOT IN ('Partner Online', 'Univ Online') AND campus <> 'TA',
              program IN ('BS MGT', 'BS HCL', 'BA ABS', 'BS MIS') OR campus = 'NT' AND list_contains(codes, program),
              partnership IN ('Partner online', 'Univ Online'), campus = 'WH' AND deg_level <> 'GR',
              campus NOT IN ('WH', 'TA') AND (list_contains(codes, program) OR program = 'BA GSE'),
              campus NOT IN ('WH', 'TA') AND program IN ('BA BA', 'BS CIS', 'BA COMM', 'BA AC', 'BA_BUAD', 'BA_BUAD_ONL', 'BA_BUAD_PD'),
              campus NOT IN ('WH', 'TA') AND program IN ('BA CJ', 'BA PSYCH', 'BA HMS', 'BA SOCSCI'),
              program IN ('AAS_CULA', 'BA_HOSM', 'BA_CULA', 'AAS_CULAACL', 'AAS_BAPA', 'CRTU PC', 'CRTU BAPA', 'BA_CULA_PD', 'BA_HOSM_PD'),
              true] AS holds FROM ({career_advisor}) r, edu),
cases AS (SELECT 'graduation_status' AS chain, holds FROM g UNION ALL SELECT 'school_year', holds FROM y UNION ALL SELECT 'career_advisor', holds FROM a),
tested AS (SELECT chain, k AS rule, coalesce(holds[k], false) AS held, list_position(list_transform(holds, lambda h: coalesce(h, false)), true) AS first
           FROM cases, range(1, 10) r(k) WHERE k <= len(holds))
SELECT chain, rule, count(*) FILTER (WHERE first = rule) AS reached, count(*) FILTER (WHERE held AND first < rule) AS lost
FROM tested GROUP BY 1, 2
