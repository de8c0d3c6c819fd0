target_date, code, name, sector, price, per, yield_rate, pbr, roe AS roe_n, earning_yield,
        rating, sales, profit, {{scores}},
        nikkeiurl AS ref_url_1, quickurl AS ref_url_2, sbiurl AS ref_url_3
