"""Sales models: pricing, demand forecasting, dealer similarity and entity resolution."""
