SELECT kept.article_id, first_pass.relevant = 'Error' AS retried, kept.* EXCLUDE (choice, article_id)
FROM triage_by_choice first_pass
JOIN triage_by_choice kept
    ON kept.article_id = first_pass.article_id AND kept.choice = if(first_pass.relevant = 'Error', 'latest', 'earliest')
WHERE first_pass.choice = 'earliest'
