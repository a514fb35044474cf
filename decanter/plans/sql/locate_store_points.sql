-- uses: located_lines
-- Raw lines with locations filled from sibling lines, then from the gazetteer.
SELECT * FROM located_lines
