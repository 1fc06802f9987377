"""The three documented silver tables and the jobs that publish them."""
