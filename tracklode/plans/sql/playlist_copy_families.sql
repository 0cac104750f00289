WITH RECURSIVE {current_sets}, {families}
SELECT *, playlist_id = family_id AS is_first FROM families
