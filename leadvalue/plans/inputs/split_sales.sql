-- The sales with the hash of their id and the side that follows from it.
SELECT *, ('0x' || md5('42:' || sale_id)[:8])::BIGINT AS id_hash, if(id_hash / 2 ** 32 < 0.2, 'test', 'train') AS split
FROM synthetic_sales
