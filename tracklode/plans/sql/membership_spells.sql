WITH {observed_days}, {spells}
SELECT * FROM spells
