SELECT change_id, term, tf, unit_weight AS weight FROM change_weights
