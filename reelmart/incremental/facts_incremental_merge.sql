-- uses: facts_by_member
SELECT * FROM facts_by_member
