-- Career advisor per distinct routing inputs of the report population.
WITH ay AS (SELECT term_code FROM term_calendar
       WHERE (term_acyr_code = 2021 AND (term_desc LIKE 'Fall%' OR term_desc LIKE 'Winter%' OR term_desc LIKE 'Ppring%'))
          OR (term_acyr_code = 2020 AND term_desc LIKE 'Summer%')),
latest AS (SELECT e.* FROM enrollments e JOIN (SELECT enr_pidm, max(enr_term_code) AS mt FROM enrollments GROUP BY enr_pidm) m
             ON m.enr_pidm = e.enr_pidm AND m.mt = e.enr_term_code),
pop AS (SELECT enr_pidm AS pidm, enr_term_code AS termcode, enr_level_code AS deg_level, enr_partnership_type AS partnership,
               enr_campus_code AS campus, enr_program_code AS program
        FROM latest
        WHERE enr_pidm IN (SELECT stu_pidm FROM students)
          AND (enr_term_code IN (SELECT term_code FROM ay) OR enr_term_code >= 202060))
SELECT DISTINCT pidm, deg_level, partnership, campus, program,
  CASE WHEN deg_level = 'GR' AND partnership NOT IN ('Partner Online', 'Univ Online') AND campus <> 'TA'
         THEN 'Graduate/Alumni Advisor'
       WHEN program IN ('BS MGT', 'BS HCL', 'BA ABS', 'BS MIS') THEN 'ADVISOR_A'
       WHEN campus = 'NT' AND program IN ('BA ECP', 'BA ECE', 'BA SS/ECE', 'BA LAS/ECE', 'BA ELED', 'BA SS/ELED',
            'BA LAS/ELED', 'BA SPE', 'BA SS/SPE', 'BA LAS/SPE', 'BA_ECED', '00 PBECE', 'ND_ECED_CERT') THEN 'ADVISOR_A'
       WHEN partnership IN ('Partner online', 'Univ Online') THEN 'ADVISOR_B'
       WHEN campus = 'WH' AND deg_level <> 'GR' THEN 'ADVISOR_C'
       WHEN campus NOT IN ('WH', 'TA') AND program IN ('BA ECP', 'BA ECE', 'BA SS/ECE', 'BA LAS/ECE', 'BA ELED',
            'BA SS/ELED', 'BA LAS/ELED', 'BA SPE', 'BA SS/SPE', 'BA LAS/SPE', 'BA_ECED', '00 PBECE', 'ND_ECED_CERT',
            'BA GSE') THEN 'ADVISOR_D'
       WHEN campus NOT IN ('WH', 'TA') AND program IN ('BA BA', 'BS CIS', 'BA COMM', 'BA AC', 'BA_BUAD',
            'BA_BUAD_ONL', 'BA_BUAD_PD') THEN 'ADVISOR_E'
       WHEN campus NOT IN ('WH', 'TA') AND program IN ('BA CJ', 'BA PSYCH', 'BA HMS', 'BA SOCSCI') THEN 'ADVISOR_F'
       WHEN program IN ('AAS_CULA', 'BA_HOSM', 'BA_CULA', 'AAS_CULAACL', 'AAS_BAPA', 'CRTU PC', 'CRTU BAPA',
            'BA_CULA_PD', 'BA_HOSM_PD') THEN 'ADVISOR_G'
       ELSE 'Unassigned' END AS career_advisor
FROM pop
