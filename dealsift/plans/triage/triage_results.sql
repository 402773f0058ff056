-- Each article's result by its latest calls.
SELECT * EXCLUDE (choice) FROM triage_by_choice WHERE choice = 'latest'
