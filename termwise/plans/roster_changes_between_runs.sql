-- Roster changes from the run as of 2021-01-15 to the run as of 2021-04-15, per student.
-- Lookups that find several values are compared by what they find.
WITH before_rows AS ({student_roster AS OF 2021-01-15 MARKED}),
after_rows AS ({student_roster MARKED}),
b AS (SELECT pidm, list_sort(list_distinct(list({'id': id, 'first': first, 'last': last, 'name': name, 'email': email, 'deg_level': deg_level, 'college': college, 'program': program, 'prog_desc': prog_desc, 'major': major, 'partnership': partnership, 'coach': coach, 'credits': credits, 'credit_band': credit_band, 'gpa': gpa, 'recent_enrolled': recent_enrolled, 'graduation': graduation, 'campus': campus, 'school_year': school_year, 'transfer_ms': transfer_ms, 'career_advisor': career_advisor, 'car_218': car_218, 'stu_city': stu_city, 'zipcode': zipcode, 'stu_state': stu_state}))) AS all_rows,
       list_sort(list_distinct(list({'v': id}))) AS id,
       list_sort(list_distinct(list({'v': first}))) AS first,
       list_sort(list_distinct(list({'v': last}))) AS last,
       list_sort(list_distinct(list({'v': name}))) AS name,
       list_sort(list_distinct(list({'v': email}))) AS email,
       list_sort(list_distinct(list({'v': deg_level}))) AS deg_level,
       list_sort(list_distinct(list({'v': college}))) AS college,
       list_sort(list_distinct(list({'v': program}))) AS program,
       list_sort(list_distinct(list({'v': prog_desc}))) AS prog_desc,
       list_sort(list_distinct(list({'v': major}))) AS major,
       list_sort(list_distinct(list({'v': partnership}))) AS partnership,
       list_sort(list_distinct(list({'v': coach}))) AS coach,
       list_sort(list_distinct(list({'v': credits}))) AS credits,
       list_sort(list_distinct(list({'v': credit_band}))) AS credit_band,
       list_sort(list_distinct(list({'v': gpa}))) AS gpa,
       list_sort(list_distinct(list({'v': recent_enrolled}))) AS recent_enrolled,
       list_sort(list_distinct(list({'v': graduation}))) AS graduation,
       list_sort(list_distinct(list({'v': campus}))) AS campus,
       list_sort(list_distinct(list({'v': school_year}))) AS school_year,
       list_sort(list_distinct(list({'v': transfer_ms}))) AS transfer_ms,
       list_sort(list_distinct(list({'v': career_advisor}))) AS career_advisor,
       list_sort(list_distinct(list({'v': car_218}))) AS car_218,
       list_sort(list_distinct(list({'v': stu_city}))) AS stu_city,
       list_sort(list_distinct(list({'v': zipcode}))) AS zipcode,
       list_sort(list_distinct(list({'v': stu_state}))) AS stu_state
      FROM before_rows GROUP BY pidm),
a AS (SELECT pidm, list_sort(list_distinct(list({'id': id, 'first': first, 'last': last, 'name': name, 'email': email, 'deg_level': deg_level, 'college': college, 'program': program, 'prog_desc': prog_desc, 'major': major, 'partnership': partnership, 'coach': coach, 'credits': credits, 'credit_band': credit_band, 'gpa': gpa, 'recent_enrolled': recent_enrolled, 'graduation': graduation, 'campus': campus, 'school_year': school_year, 'transfer_ms': transfer_ms, 'career_advisor': career_advisor, 'car_218': car_218, 'stu_city': stu_city, 'zipcode': zipcode, 'stu_state': stu_state}))) AS all_rows,
       list_sort(list_distinct(list({'v': id}))) AS id,
       list_sort(list_distinct(list({'v': first}))) AS first,
       list_sort(list_distinct(list({'v': last}))) AS last,
       list_sort(list_distinct(list({'v': name}))) AS name,
       list_sort(list_distinct(list({'v': email}))) AS email,
       list_sort(list_distinct(list({'v': deg_level}))) AS deg_level,
       list_sort(list_distinct(list({'v': college}))) AS college,
       list_sort(list_distinct(list({'v': program}))) AS program,
       list_sort(list_distinct(list({'v': prog_desc}))) AS prog_desc,
       list_sort(list_distinct(list({'v': major}))) AS major,
       list_sort(list_distinct(list({'v': partnership}))) AS partnership,
       list_sort(list_distinct(list({'v': coach}))) AS coach,
       list_sort(list_distinct(list({'v': credits}))) AS credits,
       list_sort(list_distinct(list({'v': credit_band}))) AS credit_band,
       list_sort(list_distinct(list({'v': gpa}))) AS gpa,
       list_sort(list_distinct(list({'v': recent_enrolled}))) AS recent_enrolled,
       list_sort(list_distinct(list({'v': graduation}))) AS graduation,
       list_sort(list_distinct(list({'v': campus}))) AS campus,
       list_sort(list_distinct(list({'v': school_year}))) AS school_year,
       list_sort(list_distinct(list({'v': transfer_ms}))) AS transfer_ms,
       list_sort(list_distinct(list({'v': career_advisor}))) AS career_advisor,
       list_sort(list_distinct(list({'v': car_218}))) AS car_218,
       list_sort(list_distinct(list({'v': stu_city}))) AS stu_city,
       list_sort(list_distinct(list({'v': zipcode}))) AS zipcode,
       list_sort(list_distinct(list({'v': stu_state}))) AS stu_state
      FROM after_rows GROUP BY pidm)
SELECT coalesce(b.pidm, a.pidm) AS pidm,
       CASE WHEN b.pidm IS NULL THEN 'added' WHEN a.pidm IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN b.pidm IS NULL OR a.pidm IS NULL THEN []::VARCHAR[]
            ELSE list_filter([
         CASE WHEN b.id IS DISTINCT FROM a.id THEN 'id' END,
         CASE WHEN b.first IS DISTINCT FROM a.first THEN 'first' END,
         CASE WHEN b.last IS DISTINCT FROM a.last THEN 'last' END,
         CASE WHEN b.name IS DISTINCT FROM a.name THEN 'name' END,
         CASE WHEN b.email IS DISTINCT FROM a.email THEN 'email' END,
         CASE WHEN b.deg_level IS DISTINCT FROM a.deg_level THEN 'deg_level' END,
         CASE WHEN b.college IS DISTINCT FROM a.college THEN 'college' END,
         CASE WHEN b.program IS DISTINCT FROM a.program THEN 'program' END,
         CASE WHEN b.prog_desc IS DISTINCT FROM a.prog_desc THEN 'prog_desc' END,
         CASE WHEN b.major IS DISTINCT FROM a.major THEN 'major' END,
         CASE WHEN b.partnership IS DISTINCT FROM a.partnership THEN 'partnership' END,
         CASE WHEN b.coach IS DISTINCT FROM a.coach THEN 'coach' END,
         CASE WHEN b.credits IS DISTINCT FROM a.credits THEN 'credits' END,
         CASE WHEN b.credit_band IS DISTINCT FROM a.credit_band THEN 'credit_band' END,
         CASE WHEN b.gpa IS DISTINCT FROM a.gpa THEN 'gpa' END,
         CASE WHEN b.recent_enrolled IS DISTINCT FROM a.recent_enrolled THEN 'recent_enrolled' END,
         CASE WHEN b.graduation IS DISTINCT FROM a.graduation THEN 'graduation' END,
         CASE WHEN b.campus IS DISTINCT FROM a.campus THEN 'campus' END,
         CASE WHEN b.school_year IS DISTINCT FROM a.school_year THEN 'school_year' END,
         CASE WHEN b.transfer_ms IS DISTINCT FROM a.transfer_ms THEN 'transfer_ms' END,
         CASE WHEN b.career_advisor IS DISTINCT FROM a.career_advisor THEN 'career_advisor' END,
         CASE WHEN b.car_218 IS DISTINCT FROM a.car_218 THEN 'car_218' END,
         CASE WHEN b.stu_city IS DISTINCT FROM a.stu_city THEN 'stu_city' END,
         CASE WHEN b.zipcode IS DISTINCT FROM a.zipcode THEN 'zipcode' END,
         CASE WHEN b.stu_state IS DISTINCT FROM a.stu_state THEN 'stu_state' END], lambda x: x IS NOT NULL) END AS changed_columns
FROM b FULL JOIN a ON a.pidm = b.pidm
WHERE b.pidm IS NULL OR a.pidm IS NULL OR b.all_rows IS DISTINCT FROM a.all_rows
