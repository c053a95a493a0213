"""User travel reports: stays, arrivals, trips, routes and mobility."""
