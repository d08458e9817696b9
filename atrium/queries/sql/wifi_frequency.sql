SELECT *, readings >= 20 AS kept FROM reading_counts
