-- uses: newest_weigh_ins
SELECT * FROM newest_weigh_ins
