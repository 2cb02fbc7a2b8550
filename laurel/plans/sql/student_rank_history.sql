-- Each student's ranking rows in term order, and awards held.
SELECT student_id,
       list({'year': year, 'semester': semester, 'course_id': course_id, 'class_code': class_code,
             'merit_rank': merit_rank, 'award_pct': award_pct}
            ORDER BY year NULLS FIRST, semester NULLS FIRST, course_id NULLS FIRST, class_code NULLS FIRST,
                     merit_rank NULLS FIRST, award_pct NULLS FIRST) AS history,
       count(award_pct) AS awards
FROM published_ranking GROUP BY student_id
