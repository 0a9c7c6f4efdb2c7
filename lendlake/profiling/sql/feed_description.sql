-- uses: feed_profile, feed_numeric_summary, text_columns
SELECT * EXCLUDE (value_count)
FROM feed_profile
LEFT JOIN feed_numeric_summary USING (feed, column_name)
LEFT JOIN text_columns USING (feed, column_name)
