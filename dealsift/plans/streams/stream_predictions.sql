SELECT * FROM row_summaries
