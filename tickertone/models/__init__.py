"""Machine learning jobs that train on posts and prices."""
