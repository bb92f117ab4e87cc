-- Films whose title contains 'Harbor', case-sensitively.
SELECT mid, title, genres FROM films WHERE regexp_matches(title, 'Harbor')
