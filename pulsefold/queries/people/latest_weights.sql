-- uses: newest_weigh_ins
SELECT user_id, about, weight, weighed_on FROM newest_weigh_ins
