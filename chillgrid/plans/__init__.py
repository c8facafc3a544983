"""Jobs: compose operators over a table folder or landing zone and publish results."""
