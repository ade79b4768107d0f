-- 'last, first' per author.
SELECT author_id, lname || ', ' || fname AS display_name FROM author
