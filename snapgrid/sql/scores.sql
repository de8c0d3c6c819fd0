scale, cheap, growth, profitab, safety, risk, return_rate, liquidity, trend, forex, technical
