"""Reports on stored facts and on the incoming feed."""
