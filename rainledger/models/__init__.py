"""ML models for evapotranspiration (ET) regression, what-if scenarios and climate zones."""
