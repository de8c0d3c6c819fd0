price, per, yield_rate, pbr, roe_n, earning_yield, rating, sales, profit, {{scores}}
