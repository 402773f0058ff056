SELECT * FROM triage_results
