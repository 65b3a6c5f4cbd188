SELECT model_id, topic_id, term_rank, term_id, term, weight FROM topic_weights WHERE term_rank <= 10
