SELECT *, date_trunc('second', ts) AS second FROM readings JOIN {{valid_tags}} USING (tag)
