"""Jobs and reports built from the operators: cleaning, scoring, views, KPIs, measures."""
