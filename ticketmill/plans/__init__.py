"""Export plans for issues with all lookups resolved and their four child lists, nested or flat."""
