-- uses: unique_pages
SELECT * FROM unique_pages
