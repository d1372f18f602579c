-- The home city of each user who has one.
-- uses: home_history
SELECT user_id, city AS home_city FROM home_history WHERE is_current
