"""The leaderboard, which ranks titles by their peak score in their latest one-minute window."""
