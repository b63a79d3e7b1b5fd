SELECT * FROM gym_members WHERE starts_with(lower(id), '4') AND lower(membership_status) = 'gold'
