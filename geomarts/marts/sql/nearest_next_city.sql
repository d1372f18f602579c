-- The nearest city of every stage record, by the gazetteer's next snapshot.
FROM {nearest_city WITH geo_t_next AS geo_t}
