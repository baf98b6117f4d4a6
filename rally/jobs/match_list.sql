SELECT event_id, src, dst, match_type, points, head2head_count FROM finals_matches
