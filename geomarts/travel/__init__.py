"""Travel analytics: home cities, destinations and trip frequency."""
