"""Statistical and ML models: call risk, resolution time, volume forecasts, agent effects and customer segments."""
