SELECT listing_no, name, bz_score, projects, link FROM listings
