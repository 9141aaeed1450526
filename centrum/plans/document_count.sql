-- Posts with a body.
SELECT count(body) AS n_documents FROM posts
