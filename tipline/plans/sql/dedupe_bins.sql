SELECT DISTINCT * FROM bins
