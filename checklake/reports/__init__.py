"""Business reports on sales, the menu and the dining room."""
