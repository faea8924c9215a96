"""Load jobs (bronze to silver, silver to dimension and fact tables) and table maintenance."""
