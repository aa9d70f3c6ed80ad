-- uses: filter_nonblank, feed_layouts
SELECT s.*, form, if(feed = 'physio', practitioner, NULL) AS physio
FROM filter_nonblank s
JOIN feed_layouts USING (feed)
