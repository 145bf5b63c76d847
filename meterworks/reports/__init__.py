"""Reports on revenue, demand and traffic over the valid trips."""
