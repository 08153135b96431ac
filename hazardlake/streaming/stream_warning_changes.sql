-- uses: warning_changes
-- taking: polls_in_time as compared_polls
SELECT * FROM warning_changes
