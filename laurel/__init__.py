"""laurel: merit ranking and scholarship allocation for student grades, as Spark jobs.

Loads grade workbooks, computes credit-hour-weighted term averages under per-semester eligibility rules,
dense-ranks students within course and series, splits scholarships among ties, scores access to the learning
platform, publishes the ranking safely, and reports on it.
"""

__version__ = "0.1.0"
