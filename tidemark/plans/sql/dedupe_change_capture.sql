-- One copy of each change request.
SELECT DISTINCT ON (seq) * FROM change_requests
