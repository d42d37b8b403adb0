-- uses: ranges_before_and_after_december
SELECT * EXCLUDE (drifted) FROM ranges_before_and_after_december WHERE drifted
