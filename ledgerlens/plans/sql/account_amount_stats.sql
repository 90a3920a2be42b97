SELECT AccountOriginID, row_count, amount_count, amount_mean, amount_std FROM amount_stats
