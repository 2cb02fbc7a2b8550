-- Published rows of course 189.
SELECT * FROM published_ranking WHERE course_id = 189
